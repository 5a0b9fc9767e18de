"""Operators that prepare text corpora for language-model training.

Every operator takes a documents table (``doc_id``, ``text`` and, where it learns,
``lang`` or a table of labels) and returns a DataFrame. Shared conventions:

* a null text counts as an empty one, and every text is processed whole;
* only the needed columns are read, so extra columns cannot clash; repeated rows are
  each processed and give a row each;
* an empty table gives an empty result;
* intermediate tables go under the shared folder the session names in
  ``spark.checkpoint.dir``, so that a lost executor costs a retry and not the job.
"""
