"""Job entry points that take a SparkSession and a market data folder and return a DataFrame.

Jobs that write data create a new warehouse under the cluster's shared folder, then read back and
return the output table. Queries expressible in SQL have a reference `.sql` file next to the code.
"""
