"""Operators for preparing language-model training data on Spark.

Each module holds one operator as a function on DataFrames; most add a job of
(spark, folder) that applies it to a whole table of that folder. The tables are
`documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding, label), `pages` (page_id, url, html) and
`conversations` (conv_id, turn, role, text).

Ids name the rows: a row without one is left out everywhere. Rows that repeat an id should
be copies; each comes back, with the same result, and none makes another a repetition.
Other columns may be null, and columns beyond those named above are ignored.
"""
