"""aurum: a Spark-native golden-record engine for financial asset master data.

Feeds describe the same real assets in their own ways.  The jobs in this
package reconcile them into one trusted "golden" record per asset:
ingest landed files to bronze, standardize to silver, block and score
candidate pairs, cluster matches into groups, choose surviving values by
configurable rules, and upsert the result into a gold table with
provenance and an audit history.

Every operator takes and returns DataFrames; paths and the clock are
arguments.
"""

__version__ = "0.1.0"
