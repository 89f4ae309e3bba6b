"""Operators on items (a BIGINT column ``item``) and on their histograms (``item, freq``)."""
