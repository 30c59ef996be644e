"""Models trained on the word and message counts of a log."""
