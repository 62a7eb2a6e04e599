"""End-to-end jobs and queries.

Every query function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame; jobs that save outputs take an explicit output folder.
"""
