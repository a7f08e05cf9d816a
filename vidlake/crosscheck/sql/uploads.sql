-- uses: answers, playlist_items
SELECT item.run_date, channel.channel_id, item.playlist_id, item.page_no, item.pos, item.video_id
FROM answers AS channel
JOIN playlist_items AS item
    ON item.run_date = channel.run_date
    AND item.playlist_id = (channel.items[1] ->> '$.contentDetails.relatedPlaylists.uploads')
WHERE channel.endpoint = 'channel' AND channel.detail = 'contentDetails'
    AND channel.channel_id IN (SELECT channel_id FROM tracked_channels)
