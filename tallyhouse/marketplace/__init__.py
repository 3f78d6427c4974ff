"""Reports on a marketplace's orders, customers, products, sellers, deliveries and reviews.

In all reports, an order line is one unit sold, duplicate rows are counted, strings are compared
exactly, and null keys form their own group but never match in a join.
"""
