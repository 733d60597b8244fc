"""DataFrame-to-DataFrame operators: cleaning, histograms, statistics, demand
and quality reports, outliers, sampling, regression and diagnostics. Each
``*_sql`` module states the same results in plain SQL for checking."""
