"""kartotek: build and search an organisation address directory on Apache Spark.

The directory lists organisations that do not accept electronic credit notes
(flag ``EHF_CREDITNOTE_2_0 = 'Nei'``) together with their business address from
the public business registry.  Every step is a ``DataFrame -> DataFrame``
function made of built-in Spark expressions, so Catalyst can prune columns,
push filters into the Parquet scans and keep the work inside whole-stage
code generation.

Sub-packages:

* ``functions`` - Column expressions (key validation, text folding, patterns).
* ``sources``   - table readers, reply-document parsing, snapshots and exports.
* ``operators`` - the data steps (deduplication, sampling, lookups, search...).
* ``plans``     - complete jobs and queries composed from the operators.
* ``streaming`` - Structured Streaming versions of the ingest and upkeep jobs.
"""

__version__ = "0.1.0"
