"""Transform raw listing JSON into records, weekly history and sales."""
