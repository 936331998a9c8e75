"""oddsflow: exchange-odds analytics on Spark.

Landed price-stream lines become per-runner price ticks; market catalogue
responses become a market/runner dimension; the two are joined into one wide
table that is appended without duplicates, in batch or with Structured
Streaming.  Price-ladder reports, data-quality checks and market analytics are
built on the same DataFrames.  Every public function takes and returns
DataFrames (or Columns) so batch and streaming code share one definition.
"""

__all__ = ["session", "schemas"]
