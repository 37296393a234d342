"""Ready-to-run jobs taking a Spark session and a folder of tables, and the
reference SQL the tests check them against."""
