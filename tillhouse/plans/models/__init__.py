"""Customer and product models.

Predictive models use only order lines sold before a cutoff date for training and scoring. Later lines are held
out for testing, and each model has a function that evaluates it against a simple baseline.
"""
