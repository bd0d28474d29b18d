SELECT *, CAST(published AS DATE) AS date FROM news JOIN $title_sentiment USING (title)
