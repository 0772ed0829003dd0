"""Read-only reports on learners, content, the dictionary, data quality and job runs."""
