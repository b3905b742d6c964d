-- The whole-cell texts that stand for "no value".
SELECT unnest(['', '暂无', '-', '***', '未公开', 'EEEEE']) AS text
