"""Preparation of text corpora for language-model training.

Each module holds one operator as DataFrame functions, and a job
``(spark, data_dir)`` that applies it to a whole table of a data folder:

* ``simhash``       - near-duplicate classes by SimHash fingerprints.
* ``warc``          - WARC archives: writing, record-wise recompression, index.
* ``licenses``      - license notices found by ordered signature rules.
* ``packing``       - fixed-length training sequences cut at good places.
* ``toxicity``      - toxicity scores that ignore which group a text mentions.
* ``contamination`` - documents that contain benchmark items.
* ``fertility``     - quality rules on words, lines and tokenizer statistics.
* ``sharding``      - stable, even placement of documents on shards.
* ``chat``          - chat transcripts with a mask over the assistant's texts.
* ``perplexity``    - language-model perplexity against trusted text.
* ``periodicity``   - stretches of text that repeat themselves, and texts without them.
* ``whitening``     - embeddings turned into uncorrelated components.
* ``personal``      - personal data, by its form and by its context.
"""
