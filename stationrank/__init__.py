"""stationrank: Spark-native ranking of towns by how often they run hotter than the country.

The library turns landed raw text (a gazetteer of places, a fixed-width weather
station list and daily observation lines) into typed tables, maps stations to
towns with a grid-bucketed range join, computes exact daily medians per town
and for the whole mapped network, and ranks towns into hotness deciles over a
trailing year.  Every step is a plain function from DataFrames to DataFrames,
so Catalyst plans the whole job and nothing passes through the driver.
"""

__all__ = ["settings"]
