"""End-to-end jobs. Each public function takes a SparkSession and the folder
holding the tables (``<name>.parquet``) and returns its result DataFrame."""
