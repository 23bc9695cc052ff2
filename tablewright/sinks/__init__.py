"""Writers: files, managed and external tables, partition replacement and restartable appends."""
