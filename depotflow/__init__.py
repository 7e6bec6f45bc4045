"""depotflow: warehouse order-fulfilment reporting on Apache Spark.

The library turns snapshots of a warehouse management database (order lines,
a log of scan actions, stock positions with their item, barcodes and place,
customers, staff and a queue of export requests) into:

* order lines reports: each line of an order with its item, barcodes, pick
  place and customer;
* activity reports: each logged event, enriched, with the whole seconds since
  the previous event and a green / orange / red band;
* activity summaries: how long the logged work took, and how long it would
  have taken at the pace of its non-red gaps;

for one request, a whole table of requests, or a stream of them, plus the
analytics, audits and loads a data team runs around those reports.

Every function maps DataFrames to DataFrames; only the sinks run actions.
"""

__version__ = "0.1.0"
