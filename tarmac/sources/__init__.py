"""Raw inputs (text files, CSV records, baseball tables) and result files."""
