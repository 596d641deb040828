"""Parcel routing on Spark: maps each barcode to a sorter port using a feed of depot updates."""

__version__ = "0.1.0"
