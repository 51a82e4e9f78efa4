"""feedlens: product analytics for a feed-and-messenger app, written as Spark jobs.

The package turns raw event tables (feed actions, messages, user profiles) into
experiment readouts, daily KPI reports and intraday metric alerts.  Every
operator takes DataFrames and returns a lazy DataFrame; nothing is collected to
the driver except small parameter checks.

Layout:

* ``sources``    -- table schemas, batch and stream readers, report sinks
* ``functions``  -- column helpers: UTC dates and buckets, tail probabilities,
                    hashing and seeded draws, number formatting
* ``operators``  -- the analyses: experiment units and tests, resampling,
                    histograms, KPIs, audience, monitoring, row quality
* ``plans``      -- named jobs with their standard parameters, reports and
                    alert runs that write tables
* ``streaming``  -- Structured Streaming bucket and alert jobs, bucket upserts
"""

__version__ = "0.1.0"
