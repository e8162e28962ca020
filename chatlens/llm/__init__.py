"""Operators for preparing language-model training data with Spark.

Each module holds one operator as DataFrame -> DataFrame functions plus a thin
job ``(spark, root)`` that applies it to the tables of a folder:

* ``near_duplicates``  -- word-shingle near duplicates found with a MinHash LSH forest.
* ``top_scores``       -- exact top-k inner products with a uniform score threshold.
* ``toxicity``         -- factorization machine over hashed terms.
* ``token_counts``     -- tokens of whole texts attributed to their sections.
* ``page_text``        -- main text of web pages from text density.
* ``nearest_vectors``  -- nearest neighbours by int8 block products with error bounds.
* ``languages``        -- language identification by Bayesian evidence fusion.
* ``packing``          -- best-fit packing of tokenized documents into sequences.
* ``codec``            -- BPE encoding and decoding of long texts by joining halves.
* ``web_archive``      -- WARC writing and reading through a two-level capture index.
* ``alignment``        -- which tokens of two vocabularies stand for the same text.
* ``exact_duplicates`` -- equal texts, found with a digest index kept from batch to batch.
* ``source_divergence`` -- how differently the sources of each language write.

Shared helpers: ``arrow`` (batch handling), ``components`` (connected components)
and ``vocabulary`` (tokenizer files).
"""
