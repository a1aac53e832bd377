"""shelfwise: Spark jobs that clean book, reader and rating feeds and predict
ratings of new books from the similarity of their titles.

Subpackages:

* ``sources``   - declared schemas, null tokens, CSV and catalog-reply readers.
* ``functions`` - column expressions (punctuation, tokens, number words,
                  stemming, seeded draws, bounded lookups).
* ``operators`` - DataFrame-in, DataFrame-out jobs (audits, repairs, text
                  normalisation, TF-IDF, similarity, prediction, reports).
* ``plans``     - whole flows (clean, merge, recommend, reports) and the
                  table-folder entry points that run them.
* ``streaming`` - Structured Streaming ingest and keyed upserts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
