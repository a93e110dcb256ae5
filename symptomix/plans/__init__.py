"""End-to-end jobs and the reports built on them."""
