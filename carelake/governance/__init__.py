"""Privacy and compliance: de-identification, encryption, role-based access control, erasure, retention and audit."""
