SELECT * FROM published_sites
