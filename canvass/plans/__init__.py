"""Jobs of the package: each has a DataFrame-level function and a ``run_*``
function that reads a data folder and returns the result DataFrame."""
