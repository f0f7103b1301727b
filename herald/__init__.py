"""herald: Spark jobs for SMS and WhatsApp campaign data.

``herald.plans`` holds the jobs (one function per report or table change,
each taking ``(spark, source_dir)``); ``herald.operators`` the DataFrame
transformations they are built from; ``herald.functions`` column expressions,
exact ranking and the request decoder; ``herald.sources`` schemas, table
versions and codecs; ``herald.streaming`` the stream jobs and the delivery
worker.
"""
