"""The reports, grouped by business area.

Every function takes a mapping of table name to DataFrame and returns a
lazy DataFrame.  Modules also hold reference SQL (DuckDB) stating what
each report returns, which the tests compare against.

* ``stock``       stock in and out, their reconciliation, net movements
* ``customers``   payments, orders, balances and collections per customer
* ``orders``      localized headers and lines, status counts, sales
* ``operations``  lead times, sales against stock outflow, top order takers
* ``exports``     the two exported reports after cleaning, row numbering
* ``charts``      rankings, histograms and density curves of the exports
* ``quality``     line validation, reference checks, product catalogue
* ``approx``      sketch-based distinct counts, quantiles and heavy hitters
* ``clusters``    delivery areas by k-means
* ``forecast``    next month's outgoing stock per item
"""
