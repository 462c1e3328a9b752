"""Jobs that write: the nightly source-to-lake-to-warehouse load, and maintenance of both stores."""
