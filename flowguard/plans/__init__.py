"""End-to-end jobs. Each public job takes (spark, data_dir), reads the flow tables of that
folder and returns a DataFrame; DuckDB SQL constants beside a job state its expected result."""
