"""Spark jobs for second-hand phone marketplace listings.

Sources turn stored captures and exports into one listings table; operators
and plans validate, deduplicate, merge, extract specs and build features;
models train price models with calibrated intervals; jobs expose every step as
a function of (spark, data_dir) returning a DataFrame.
"""
