"""The data steps of the directory, each a function of DataFrames.

* ``participants`` - feed validation, deduplication, candidates, sampling, seeding.
* ``registry``     - registry lookups, misses, address cleaning and rejects.
* ``directory``    - marking, joining and the composed build plan with stage counts.
* ``search``       - one search and the replay of a search log over a key index.
* ``changes``      - change-log deliveries, upserts, histories and late events.
* ``graph``        - connected components of nodes that share values.
* ``fuzzy``        - clusters of addresses that denote the same place.
* ``matching``     - registry suggestions for unregistered participants.
* ``prediction``   - the lookup-failure model.
* ``sorting``      - consecutive positions in key order.
* ``columns``      - generic column and row helpers for raw inputs.
"""
