"""Reading and storing data.

* ``tables``     declared schemas of the extracts and a checked reader
* ``extracts``   schema-checked loading of every extract into a store
* ``database``   parallel JDBC extraction and in-database queries
* ``workbooks``  spreadsheet workbooks, written and read in parallel
* ``stored``     results as plain Parquet folders, and changes kept by streams
"""
