"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface:

* :mod:`~cardsieve.llm.quality_rules`   -- document rules and host verdicts
* :mod:`~cardsieve.llm.simhash`         -- near-duplicate groups by SimHash fingerprints
* :mod:`~cardsieve.llm.decontamination` -- benchmark passages inside documents
* :mod:`~cardsieve.llm.mixing`          -- source mixing by Poisson replication
* :mod:`~cardsieve.llm.token_archive`   -- token ids in entropy-coded binary files
* :mod:`~cardsieve.llm.passages`        -- removal of passages that repeat across a corpus
* :mod:`~cardsieve.llm.lines`           -- removal of lines that many documents share
* :mod:`~cardsieve.llm.periods`         -- detection and removal of periodic runs of words
* :mod:`~cardsieve.llm.negatives`       -- hard negatives for training on embeddings
* :mod:`~cardsieve.llm.language`        -- language identification
* :mod:`~cardsieve.llm.ranking`         -- quality scores learned from preference pairs
* :mod:`~cardsieve.llm.pseudonyms`      -- format-preserving pseudonyms for personal data
* :mod:`~cardsieve.llm.warc`            -- WARC archives: writing, reading and salvage

:mod:`~cardsieve.llm.queries` applies them to the tables of a deployment folder.
"""
