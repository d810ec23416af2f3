"""churnspark: customer-churn analytics for loyalty-card sales on Spark.

The package turns sales lines into one feature row per customer, labels
customers who stopped buying, trains and evaluates tree ensembles,
scores every customer into risk bands and explains tree models with exact
TreeSHAP, all as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
