"""The datasets: staging models, views, reports, loads and analyses.

Models are lazy ``DataFrame -> DataFrame`` functions.  Each module also has
``*_job(spark, export_dir)`` functions that read an export folder, run the
model and store or publish the result where the dataset calls for it.
"""
