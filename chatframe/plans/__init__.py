"""Jobs over stored tables: each function takes ``(spark, root)``, where
``root`` is the folder holding the tables, and returns the result frame."""
