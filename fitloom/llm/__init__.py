"""Text preprocessing for language-model training: filter, deduplicate, score, search, cluster, mix, encode and pack.

Each module has operators, which take and return DataFrames, and a job ``job(spark, data_dir, output_dir=None, ...)``
that applies them to these Parquet tables in ``data_dir``:

``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality (1 good, 0 bad), toxic (1 or 0), for a subset of the documents
``embeddings``     vec_id, embedding
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
"""
