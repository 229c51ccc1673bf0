"""Training-data preparation on Spark: cleaning, de-duplication, mixing, packing and formatting.

Each module holds one operator with a general interface. ``corpus_jobs``
applies them to the tables of a folder. Operators share three conventions:

* A *word* is a run of characters other than space, tab, line feed, vertical
  tab, form feed and carriage return; letters are folded only from A-Z.
* Intermediate tables are written under the session's
  ``spark.checkpoint.dir``, so a lost executor costs a re-read, not a re-run.
* Null texts count as empty, and extra columns of the input never clash with
  the columns an operator needs.
"""
