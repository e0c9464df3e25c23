"""End-to-end plans: the cleaning job and the jobs that read a folder of tables."""
