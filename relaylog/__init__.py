"""relaylog: message-delivery analytics on Spark.

From a table of chat messages and a log of their delivery status events, the
package cleans and validates both feeds, rolls the log up into per-message
counts and latest-event details, joins that into one unified view, finds
duplicate content and keys, scores data quality, keeps message versions and
publishes the results as catalog tables or JSON Lines. Everything is a plain
function from DataFrames to DataFrames built from Spark's own operators.
"""

__version__ = "0.1.0"
