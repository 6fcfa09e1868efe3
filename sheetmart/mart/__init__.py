"""The persisted star-schema data mart and the jobs that load, describe and export it."""
