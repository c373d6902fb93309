"""Operators for preparing training text: sharding, URL rules, fingerprints,
near-duplicate joins, token files, secret and personal-data scans, benchmark
decontamination, packing and quality scoring."""
