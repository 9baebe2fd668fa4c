"""Native column expressions. None of them triggers a Spark job or uses a Python UDF."""
