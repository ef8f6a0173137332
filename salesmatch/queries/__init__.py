"""Named queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds one ``<table>.parquet`` per input table.  ``sales`` covers
the invoice reports and the stored cleaned table, ``identity`` the person
matching, ``tables`` the user, staff and catalog-table jobs, and
``landing`` the validation of landed CSV lines.
"""
