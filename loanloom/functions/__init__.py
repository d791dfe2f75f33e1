"""Column expressions. Nothing here reads data, shuffles or starts a job."""
