"""``DataFrame -> DataFrame`` operators.

Operators that compute statistics take ``by``, the grouping columns the statistics are taken
over (the preprocessing uses ``["split"]``), and join the statistics back instead of collecting
them to the driver.
"""
