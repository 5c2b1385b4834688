"""tidemark: a Spark-native market and macro-indicator warehouse.

Landed JSON payloads of a daily price feed and an indicator feed are classified,
flattened and typed into raw tables; staging keeps the latest loaded row per key;
facts add returns, period-over-period changes and moving averages with window
functions; a type-2 company dimension and a calendar complete the star; data
checks close every refresh.  Every step is a DataFrame-to-DataFrame function so
that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
