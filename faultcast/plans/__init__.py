"""End-to-end jobs composed of operators. Functions named ``run_...`` read from and write to the given paths."""
