"""DataFrame -> DataFrame operators over quotes, bars, books, predictions and signals."""
