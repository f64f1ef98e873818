"""Named jobs that read the market tables from a folder and compose the operators."""
