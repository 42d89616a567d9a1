"""DataFrame transformations for fleet analysis. None of them write output.

``readings`` refers to engine readings with cleaned sensor values (``sources.tables.clean_sensors``), and
``scored`` refers to the output of ``scoring.with_health``.
"""
