"""End-to-end jobs and the query functions of a data folder."""
