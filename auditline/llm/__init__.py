"""Operators that prepare text corpora for training language models.

Filters, classifiers, deduplication, packing, token files, exact vector search
and subword encoding over tables of documents, pages and embeddings. Nothing
else in the library imports this package; :mod:`auditline.llm.queries` applies
the operators to a folder of tables.
"""
