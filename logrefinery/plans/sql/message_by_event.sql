-- Reference: message name by event type; appended to app_events.sql.
SELECT tarih, customerid, eventid,
       CASE WHEN eventdisplayname = 'pushNotificationTapped' THEN push_event_key
            WHEN eventdisplayname = 'inappMessageClose' THEN inapp_message_name END AS message_str
FROM dedup
