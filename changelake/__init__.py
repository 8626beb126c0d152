"""changelake: change-data-capture lakehouse jobs on PySpark (see README.md)."""
