SELECT DISTINCT * FROM appointments
