"""Training-text preparation: mixing, language identification, toxicity, duplicates, chat
formatting, URL filters, secret scans, sequence packing and line quality.

Each module holds one operator on DataFrames and, at its end, the job that applies it to the whole
table of a data folder."""
