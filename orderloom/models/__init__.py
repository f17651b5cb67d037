"""Models trained on order history with Spark ML or plain aggregation.

Predictive models are trained only on data before a cutoff date, then evaluated on later data against a simple
baseline.
"""
