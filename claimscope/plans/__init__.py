"""Runnable jobs: each reads the tables it needs from a folder and returns its
result as a DataFrame. Jobs that publish tables also write them."""
