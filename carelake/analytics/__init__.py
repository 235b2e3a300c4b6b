"""Reports on readmissions, disease, revenue, appointments and capacity, and the dashboard views."""
