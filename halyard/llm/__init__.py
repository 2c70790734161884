"""Operators for preparing language-model training data: token counts, secret
scans, packing, source mixing, language identification, vector search,
toxicity, chat formatting, fingerprints and near-duplicate joins.

Every operator takes and returns DataFrames.  Rows are keyed by the id column
the caller names; nothing here is imported by the rest of the library."""
