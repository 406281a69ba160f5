"""tidemark: a Spark-native daily price warehouse for collectible trading cards.

Raw catalog and price feeds become a typed star schema (staged tables, a
printing dimension, a daily price fact and gap-aware movement metrics),
checked by data-quality rules and summarised by median-based analyses.
Every step is a DataFrame function, so Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
