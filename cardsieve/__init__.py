"""cardsieve: validate, load and report merchant card-transaction submissions on Spark.

Merchants drop CSV files of card transactions into a landing zone. Every landed
file version is registered in a ledger, its lines are checked against four
ordered rejection rules, accepted and rejected lines are split, a quality
summary is computed per version, accepted lines are loaded into a typed
transactions table (all or nothing per version) and a report row is produced
per loaded version with a known merchant.

All work is expressed with the DataFrame API so that any number of files is
handled by one Spark plan: the file version ``(file_id, landed_at)`` is a
column, per-file aggregates are ``groupBy`` on it and per-file lookups are joins.

Sub-packages:

* :mod:`cardsieve.sources`    -- reading the input tables and landing zones
* :mod:`cardsieve.functions`  -- column expressions (cleaning, rules, name parsing)
* :mod:`cardsieve.operators`  -- DataFrame -> DataFrame building blocks
* :mod:`cardsieve.plans`      -- jobs that write outputs, ledgers and tables
* :mod:`cardsieve.streaming`  -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
