"""Text extraction from crawled pages: main-content extraction and web archive handling."""
